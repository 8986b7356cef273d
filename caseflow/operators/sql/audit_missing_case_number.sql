SELECT mycase_id, participant_id, attorney, case_name, 'Case number missing' AS item
FROM ${scoped_cases} c WHERE lower(trim(case_id)) = 'nan'
