-- encloses: monthly_state_figures, corrected_state_figures
SELECT
    coalesce(earlier.nu_ano, later.nu_ano) AS nu_ano,
    coalesce(earlier.nu_mes, later.nu_mes) AS nu_mes,
    coalesce(earlier.no_uf, later.no_uf) AS no_uf,
    earlier.admissions AS old_admissions,
    earlier.deaths AS old_deaths,
    earlier.cost AS old_cost,
    earlier.population AS old_population,
    later.admissions,
    later.deaths,
    later.cost,
    later.population
FROM monthly_state_figures AS earlier
FULL JOIN corrected_state_figures AS later
    ON earlier.nu_ano = later.nu_ano
    AND earlier.nu_mes = later.nu_mes
    AND earlier.no_uf IS NOT DISTINCT FROM later.no_uf
WHERE earlier.admissions IS NOT NULL OR later.admissions IS NOT NULL
