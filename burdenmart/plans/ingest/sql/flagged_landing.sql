-- Every delivered row, with whether each of its diagnoses is in a smoking-related category.
WITH related (form) AS (
    VALUES ('^(C0[0-9]|C1[0-5]|C25|C3[2-4]|C53|C67|F17|I2[0-5]|I6[0-9]|I70|J4[0-4]|T65|Z72)')
)
SELECT
    *,
    coalesce(regexp_matches(diag_princ, (SELECT form FROM related)), false) AS primary_matches,
    coalesce(regexp_matches(diag_secun, (SELECT form FROM related)), false) AS secondary_matches
FROM sih_landing
