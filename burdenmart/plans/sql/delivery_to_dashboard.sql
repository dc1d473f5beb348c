-- uses: staged_admission_fields as raw_sih, staged_population_fields as raw_ibge
-- uses: yearly_state_indicators
SELECT * FROM yearly_state_indicators
