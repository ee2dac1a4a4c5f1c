-- The data model without rows whose Attribute is null.
SELECT model_pos, Attribute, Description, DependsOn, Valid_Values, Required, Parent, Validation_Rules
FROM data_model WHERE Attribute IS NOT NULL
