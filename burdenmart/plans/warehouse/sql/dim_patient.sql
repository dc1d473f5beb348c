-- uses: parsed_admissions
SELECT row_number() OVER (ORDER BY nu_idade, desc_sexo, desc_raca) AS sk_paciente, *
FROM (SELECT DISTINCT nu_idade, desc_sexo, desc_raca, desc_faixa_etaria FROM parsed_admissions)
WHERE nu_idade >= 35
