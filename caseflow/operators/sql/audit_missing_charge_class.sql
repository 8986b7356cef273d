SELECT mycase_id, participant_id, attorney, case_status, 'Missing pre-trial class' AS item
FROM ${scoped_cases} c WHERE legal_id IS NOT NULL AND class_prior_to_trial_plea IS NULL
UNION ALL
SELECT mycase_id, participant_id, attorney, case_status, 'Missing post-trial class'
FROM ${scoped_cases} c
WHERE (lower(case_status) LIKE '%case closed%' OR lower(case_status) LIKE '%post-sentencing%'
       OR lower(case_status) LIKE '%probation%')
  AND class_after_trial_plea IS NULL
