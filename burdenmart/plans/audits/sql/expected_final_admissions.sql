-- uses: reporting_delay
WITH aged AS (
    SELECT *, date_diff('month', admission_month, DATE '2021-12-01')::INT AS age_months
    FROM reporting_delay
    WHERE admission_month BETWEEN DATE '2011-01-01' AND DATE '2021-12-01'
), growth AS (
    SELECT
        step,
        sum(n_rows) / sum(n_rows) FILTER (delay_months < step) AS factor
    FROM (SELECT DISTINCT delay_months AS step FROM aged)
    JOIN aged ON step BETWEEN delay_months AND age_months
    GROUP BY step
), monthly AS (
    SELECT
        admission_month,
        age_months,
        sum(if(delay_months <= age_months, n_rows, 0))::BIGINT AS n_reported,
        sum(if(delay_months > age_months, n_rows, 0))::BIGINT AS n_reported_later,
        (SELECT 1 / coalesce(product(factor), 1) FROM growth WHERE step > age_months) AS usual_share
    FROM aged
    GROUP BY admission_month, age_months
)
SELECT *, n_reported / usual_share AS expected_total FROM monthly
