-- The monthly figures of a star built anew from corrected staging.
-- uses: corrected_admissions as raw_sih, monthly_state_figures
SELECT * FROM monthly_state_figures
