-- Each column of the two silver and the two gold tables, with its type and its counts.
-- uses: silver_closures, silver_businesses, gold_business_compensation, gold_street_compensation
WITH audited (TableName, layout, counts) AS (
    SELECT 'street_closures_silver', (SELECT list(d) FROM (DESCRIBE silver_closures) d), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)), count(*) FROM silver_closures)
    UNION ALL
    SELECT 'business_silver', (SELECT list(d) FROM (DESCRIBE silver_businesses) d), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)), count(*) FROM silver_businesses)
    UNION ALL
    SELECT 'annual_business_compensation_2023',
        (SELECT list(d) FROM (DESCRIBE gold_business_compensation) d), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)), count(*) FROM gold_business_compensation)
    UNION ALL
    SELECT 'annual_street_compensation_2023',
        (SELECT list(d) FROM (DESCRIBE gold_street_compensation) d), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)), count(*) FROM gold_street_compensation)
)
SELECT TableName, layout[place].column_name AS ColumnName, place::INTEGER AS Position,
    CASE layout[place].column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(layout[place].column_type) END AS DataType,
    counts[-1] AS RowCount, counts[-1] - counts[place] AS NullCount
FROM (SELECT *, generate_subscripts(layout, 1) AS place FROM audited)
