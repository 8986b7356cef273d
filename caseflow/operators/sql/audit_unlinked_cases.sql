SELECT mycase_id, participant_id, attorney, case_name, 'Case not linked to legal record' AS item
FROM ${scoped_cases} c WHERE legal_id IS NULL
