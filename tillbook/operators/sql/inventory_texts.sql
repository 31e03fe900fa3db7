-- uses: missing_markers
SELECT CASE WHEN COLUMNS(*) NOT IN (FROM missing_markers) THEN COLUMNS(*) END FROM raw_inventory
