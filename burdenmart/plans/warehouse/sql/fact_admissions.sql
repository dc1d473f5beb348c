-- uses: admission_fact_rows
SELECT * EXCLUDE (nu_trimestre, desc_faixa_etaria, desc_doenca) FROM admission_fact_rows
