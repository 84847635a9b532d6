WITH /*ratios*/
SELECT uw_year, sob_group, cob, is_group, pckg_desc, override_ratio FROM ratios
