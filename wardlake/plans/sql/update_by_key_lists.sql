-- uses: sources, updates
SELECT *, old_value IS DISTINCT FROM new_value AS changed FROM updates
