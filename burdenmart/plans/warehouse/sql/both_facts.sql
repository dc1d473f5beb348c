-- The rows of both facts stacked; a measure is null in the rows of the other fact.
-- uses: admission_fact_rows, population_fact_rows
SELECT * FROM admission_fact_rows
UNION ALL BY NAME
SELECT * FROM population_fact_rows
