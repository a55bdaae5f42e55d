-- uses: late_by_state, rfm_segments, predictor_picklists
SELECT 'late_by_state' AS report, position, customer_state AS label, late_pct AS figure
FROM late_by_state
UNION ALL
SELECT 'rfm_segments', position, segment, customer_count FROM rfm_segments
UNION ALL
SELECT picklist, position, choice, NULL FROM predictor_picklists
