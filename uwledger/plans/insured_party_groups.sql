WITH RECURSIVE names AS (
  SELECT upper(trim(insured_name, ' ' || chr(9) || chr(13) || chr(10))) AS name, count(*) AS lines
  FROM ledger_entries WHERE insured_name IS NOT NULL GROUP BY 1
),
pieces AS (
  SELECT name, lines, list_distinct(list_transform(range(1, length(name) - 1), lambda i: substring(name, i, 3))) AS pieces
  FROM names WHERE length(name) >= 3
),
pairs AS (
  SELECT a.name AS insured_name, a.lines, b.name AS match, b.lines AS match_lines,
         len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS both_sizes
  FROM pieces a JOIN pieces b ON b.lines > a.lines OR (b.lines = a.lines AND b.name < a.name)
),
matches AS (
  SELECT insured_name, lines, match, shared / (both_sizes - shared) AS similarity
  FROM pairs WHERE shared / (both_sizes - shared) >= 0.7
  QUALIFY row_number() OVER (PARTITION BY insured_name ORDER BY similarity DESC, match_lines DESC, match) = 1
),
chain AS (
  SELECT insured_name, match AS party FROM matches
  UNION ALL
  SELECT c.insured_name, m.match FROM chain c JOIN matches m ON m.insured_name = c.party
)
SELECT m.insured_name, m.lines, m.match, m.similarity, c.party
FROM matches m JOIN chain c ON c.insured_name = m.insured_name
WHERE c.party NOT IN (SELECT insured_name FROM matches)
