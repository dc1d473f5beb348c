-- uses: yearly_state_indicators
SELECT no_uf, nu_ano, cost, person_years, cost_per_capita FROM yearly_state_indicators
