-- The estimates that the population load stages, with their numbers.
-- uses: staged_population_fields as raw_ibge, parsed_estimates
SELECT * FROM parsed_estimates
