-- Lookup label: spaces removed, then lower-cased.
SELECT model_pos, Attribute, lower(replace(Attribute, ' ', '')) AS label
FROM data_model WHERE Attribute IS NOT NULL
