-- The runs of consecutive closed days of each street.
-- uses: closed_street_days
WITH numbered AS (
    SELECT *, ClosureDate - (row_number() OVER (PARTITION BY StreetName ORDER BY ClosureDate))::INTEGER AS spell
    FROM closed_street_days
),
spells AS (
    SELECT StreetName, min(ClosureDate) AS FirstDate, max(ClosureDate) AS LastDate, count(*)::INTEGER AS Days
    FROM numbered GROUP BY StreetName, spell
)
SELECT *, (FirstDate - lag(LastDate) OVER (PARTITION BY StreetName ORDER BY FirstDate) - 1)::INTEGER AS OpenDaysBefore
FROM spells
