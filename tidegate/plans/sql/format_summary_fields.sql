-- The run time and the qualifying share, with four decimals and halves to even, as text.
-- uses: summary_figures
SELECT run_time, (units // 10000) || '.' || lpad((units % 10000)::VARCHAR, 4, '0') AS percent_text
FROM (
    SELECT run_time, CASE WHEN total_items > 0 THEN total_items::HUGEINT END AS total,
           qualifying_items * 1000000 // total AS whole, qualifying_items * 1000000 % total AS rest,
           whole + (2 * rest + whole % 2 > total)::INTEGER AS units
    FROM summary_figures
)
