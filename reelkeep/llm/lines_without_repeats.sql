WITH lines AS (
  SELECT doc_id, unnest(range(len(parts))) AS place, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
  SELECT doc_id, place AS first_line, lead(place, 2) OVER along AS last_line,
         [line, lead(line) OVER along, lead(line, 2) OVER along] AS three
  FROM lines
  WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
  WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), later AS (
  FROM windows
  WHERE last_line IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, first_line) > 1
), removed AS (
  SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS place, true AS gone FROM later
)
SELECT doc_id, count(line)::INT AS n_lines, count(gone)::INT AS n_removed,
       CASE WHEN count(line) > 0
         THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '')
       END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
