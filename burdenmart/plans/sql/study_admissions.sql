-- The staged records of the study's years and ages.
-- uses: parsed_admissions
SELECT * FROM parsed_admissions WHERE nu_ano BETWEEN 2011 AND 2021 AND nu_idade >= 35
