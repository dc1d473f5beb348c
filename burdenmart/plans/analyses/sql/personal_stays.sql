-- One row per birth day, sex, municipality and day of admission.
-- uses: parsed_admissions
SELECT
    nasc, sexo, munic_res, admitted,
    max(stay_days) AS days,
    max(stay_days) FILTER (stay_days <= 365) AS known_days,
    count(*) FILTER (death_flag = 1) > 0 AS is_fatal
FROM parsed_admissions
WHERE born IS NOT NULL AND admitted IS NOT NULL AND sexo IN ('1', '3')
    AND regexp_full_match(munic_res, '[0-9]{6}') AND stay_days >= 0
GROUP BY ALL
