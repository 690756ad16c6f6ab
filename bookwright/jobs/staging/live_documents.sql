-- uses: current_headers
SELECT * FROM current_headers WHERE is_deleted IS NOT TRUE
