-- The cost at every rate in whole cents, and the highest rate within each budget.
-- uses: gold_business_compensation
WITH costs AS (
    SELECT cents / 100 AS Rate, coalesce(sum(CompensatedDays * least(Area * (cents / 100), 10000)), 0) AS Cost
    FROM range(10001) AS rates(cents)
    LEFT JOIN (SELECT * FROM gold_business_compensation WHERE isfinite(Area) AND Area > 0) ON true
    GROUP BY cents
),
budgets AS (
    SELECT BudgetPercent, (SELECT Cost FROM costs WHERE Rate = 100) * BudgetPercent / 100 AS Budget
    FROM (VALUES (25), (50), (75), (90)) AS listed(BudgetPercent)
)
SELECT BudgetPercent, Budget, max(Rate) AS Rate, arg_max(Cost, Rate) AS Cost
FROM budgets JOIN costs ON Cost <= Budget * (1 + 1e-12)
GROUP BY BudgetPercent, Budget
