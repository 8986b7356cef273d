SELECT mycase_id, participant_id, attorney, case_outcome, 'Outcome date missing' AS item
FROM ${scoped_cases} c WHERE case_outcome IS NOT NULL AND case_outcome_date IS NULL
