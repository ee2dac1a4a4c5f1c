-- The first model row (smallest model_pos) of each label.
SELECT label, model_pos, Attribute, DependsOn, Valid_Values FROM (
  SELECT *, lower(replace(Attribute, ' ', '')) AS label FROM data_model WHERE Attribute IS NOT NULL
) AS labelled
QUALIFY row_number() OVER (PARTITION BY label ORDER BY model_pos) = 1
