-- uses: rfm_scores, rfm_code_segments
SELECT customer_id, rfm_code, segment
FROM rfm_scores JOIN rfm_code_segments USING (rfm_code)
