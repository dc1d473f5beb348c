-- The records of the study's years and ages among those that the monthly load stages.
-- uses: staged_admission_fields as raw_sih, study_admissions
SELECT * FROM study_admissions
