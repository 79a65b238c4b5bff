SELECT report, row_label, series,
       dense_rank() OVER (
           PARTITION BY report
           ORDER BY CASE WHEN report = 'seniority_mix_by_edition'
                         THEN list_position(['Júnior', 'Pleno', 'Sênior', 'Especialista/Staff+'], series) END,
                    series
       )::INTEGER AS column_no,
       "value" AS pct
FROM {{gold_to_reports}}
WHERE report LIKE '%_by_edition' OR report LIKE '%_by_seniority'
