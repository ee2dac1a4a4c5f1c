-- Comma-separated list pieces, spaces stripped at both ends, empty pieces left out.
WITH lists AS (
  SELECT model_pos, 'DependsOn' AS list, string_split(DependsOn, ',') AS parts
  FROM data_model WHERE Attribute IS NOT NULL AND DependsOn IS NOT NULL
  UNION ALL
  SELECT model_pos, 'Valid_Values', string_split(Valid_Values, ',')
  FROM data_model WHERE Attribute IS NOT NULL AND Valid_Values IS NOT NULL
), pieces AS (
  SELECT model_pos, list, generate_subscripts(parts, 1) AS pos, unnest(parts) AS piece FROM lists
)
SELECT model_pos, list, CAST(pos AS INTEGER) AS pos, regexp_replace(piece, '^ +| +$', '', 'g') AS item
FROM pieces
WHERE regexp_replace(piece, '^ +| +$', '', 'g') <> ''
