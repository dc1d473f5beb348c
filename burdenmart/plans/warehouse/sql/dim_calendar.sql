-- uses: parsed_admissions
SELECT
    row_number() OVER (ORDER BY nu_ano, nu_mes) AS sk_calendario,
    nu_ano,
    nu_mes,
    CASE WHEN nu_mes BETWEEN 1 AND 12 THEN [
        'Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'
    ][nu_mes] ELSE 'Desconhecido' END AS no_mes,
    CASE WHEN nu_mes BETWEEN 1 AND 12 THEN (nu_mes + 2) // 3 ELSE 0 END AS nu_trimestre
FROM (SELECT DISTINCT nu_ano, nu_mes FROM parsed_admissions)
WHERE nu_ano IS NOT NULL AND nu_mes IS NOT NULL
