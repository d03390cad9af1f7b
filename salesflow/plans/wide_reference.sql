-- The finished wide sales table, in DuckDB SQL over the five raw tables: the same cleaning,
-- join and final fill as the Spark ETL job, written independently as a check on it.
WITH
sales_parsed AS (
    SELECT id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
           store_nbr, family, sales, onpromotion
    FROM daily_sales
),
sales_distinct AS (SELECT DISTINCT * FROM sales_parsed),
sales_fill AS (
    SELECT
        (SELECT date FROM (SELECT date, count(*) AS n FROM sales_distinct WHERE date IS NOT NULL GROUP BY date)
         ORDER BY n DESC, date LIMIT 1) AS date_mode,
        (SELECT family FROM (SELECT family, count(*) AS n FROM sales_distinct WHERE family IS NOT NULL GROUP BY family)
         ORDER BY n DESC, family LIMIT 1) AS family_mode,
        (SELECT avg(v) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n
                             FROM (SELECT store_nbr::DOUBLE AS v FROM sales_distinct WHERE store_nbr IS NOT NULL))
         WHERE r IN ((n - 1) // 2, n // 2)) AS store_median,
        (SELECT avg(v) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n
                             FROM (SELECT sales AS v FROM sales_distinct WHERE sales IS NOT NULL))
         WHERE r IN ((n - 1) // 2, n // 2)) AS sales_median,
        (SELECT avg(v) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n
                             FROM (SELECT onpromotion::DOUBLE AS v FROM sales_distinct WHERE onpromotion IS NOT NULL))
         WHERE r IN ((n - 1) // 2, n // 2)) AS promo_median
),
sales_clean AS (
    SELECT s.id,
           coalesce(s.date, (SELECT date_mode FROM sales_fill)) AS date,
           coalesce(s.store_nbr::DOUBLE, (SELECT store_median FROM sales_fill)) AS store_nbr,
           coalesce(s.family, (SELECT family_mode FROM sales_fill)) AS family,
           coalesce(s.sales, (SELECT sales_median FROM sales_fill)) AS sales,
           coalesce(s.onpromotion::DOUBLE, (SELECT promo_median FROM sales_fill)) AS onpromotion
    FROM sales_distinct s
),
stores_distinct AS (SELECT DISTINCT * FROM stores),
stores_clean AS (
    SELECT store_nbr,
           coalesce(city, (SELECT city FROM (SELECT city, count(*) AS n FROM stores_distinct WHERE city IS NOT NULL GROUP BY city) ORDER BY n DESC, city LIMIT 1)) AS city,
           coalesce(state, (SELECT state FROM (SELECT state, count(*) AS n FROM stores_distinct WHERE state IS NOT NULL GROUP BY state) ORDER BY n DESC, state LIMIT 1)) AS state,
           coalesce(type, (SELECT type FROM (SELECT type, count(*) AS n FROM stores_distinct WHERE type IS NOT NULL GROUP BY type) ORDER BY n DESC, type LIMIT 1)) AS type,
           cluster
    FROM stores_distinct
),
hol_parsed AS (
    SELECT row_number() OVER () AS rn,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
           type, locale, locale_name, description, transferred
    FROM holiday_events
),
hol_distinct AS (
    SELECT date, type, locale, locale_name, description, transferred, min(rn) AS rn
    FROM hol_parsed GROUP BY ALL
),
hol_clean AS (
    SELECT rn,
           coalesce(date, (SELECT date FROM (SELECT date, count(*) AS n FROM hol_distinct WHERE date IS NOT NULL GROUP BY date) ORDER BY n DESC, date LIMIT 1)) AS date,
           type, locale, locale_name, description, transferred
    FROM hol_distinct
),
hol_first AS (
    SELECT date, type AS holiday_type, locale, locale_name, description, transferred
    FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY rn) AS k FROM hol_clean)
    WHERE k = 1
),
oil_distinct AS (
    SELECT DISTINCT
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
           dcoilwtico
    FROM oil_prices
),
oil_days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM oil_distinct WHERE date IS NOT NULL
),
oil_cal AS (
    SELECT d.date, o.dcoilwtico
    FROM oil_days d LEFT JOIN (SELECT * FROM oil_distinct WHERE date IS NOT NULL) o ON d.date = o.date
),
oil_nb AS (
    SELECT date, dcoilwtico,
           (last_value(CASE WHEN dcoilwtico IS NOT NULL THEN date END IGNORE NULLS) OVER wp - DATE '1970-01-01')::DOUBLE AS x0,
           last_value(dcoilwtico IGNORE NULLS) OVER wp AS y0,
           (first_value(CASE WHEN dcoilwtico IS NOT NULL THEN date END IGNORE NULLS) OVER wn - DATE '1970-01-01')::DOUBLE AS x1,
           first_value(dcoilwtico IGNORE NULLS) OVER wn AS y1
    FROM oil_cal
    WINDOW wp AS (ORDER BY date, dcoilwtico NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wn AS (ORDER BY date, dcoilwtico NULLS LAST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
oil_line AS (
    SELECT date,
           CASE WHEN dcoilwtico IS NULL AND y0 IS NOT NULL AND y1 IS NOT NULL
                THEN y0 + (y1 - y0) * ((date - DATE '1970-01-01')::DOUBLE - x0) / (x1 - x0)
                ELSE dcoilwtico END AS v
    FROM oil_nb
),
oil_clean AS (
    SELECT date,
           coalesce(v,
                    first_value(v IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                    last_value(v IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS dcoilwtico
    FROM oil_line
),
tx_distinct AS (
    SELECT DISTINCT
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
           store_nbr, transactions
    FROM daily_transactions
),
tx_clean AS (
    SELECT coalesce(date, (SELECT date FROM (SELECT date, count(*) AS n FROM tx_distinct WHERE date IS NOT NULL GROUP BY date) ORDER BY n DESC, date LIMIT 1)) AS date,
           store_nbr,
           coalesce(transactions::DOUBLE,
                    (SELECT avg(v) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n
                                         FROM (SELECT transactions::DOUBLE AS v FROM tx_distinct WHERE transactions IS NOT NULL))
                     WHERE r IN ((n - 1) // 2, n // 2))) AS transactions
    FROM tx_distinct
),
joined AS (
    SELECT s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion,
           st.city, st.state, st.type AS store_type, st.cluster,
           t.transactions, o.dcoilwtico,
           h.holiday_type, h.locale, h.locale_name, h.description, h.transferred
    FROM sales_clean s
    LEFT JOIN stores_clean st ON s.store_nbr = st.store_nbr::DOUBLE
    LEFT JOIN tx_clean t ON s.date = t.date AND s.store_nbr = t.store_nbr::DOUBLE
    LEFT JOIN oil_clean o ON s.date = o.date
    LEFT JOIN hol_first h ON s.date = h.date
),
joined_repeats AS (
    SELECT (SELECT count(*) FROM joined) - (SELECT count(*) FROM (SELECT DISTINCT * FROM joined)) AS n
),
filled AS (
    SELECT id, date, store_nbr, family, sales, coalesce(onpromotion, 0.0) AS onpromotion,
           city, state, store_type, cluster, coalesce(transactions, 0.0) AS transactions, dcoilwtico,
           coalesce(holiday_type, 'Normal') AS holiday_type, coalesce(locale, 'National') AS locale,
           coalesce(locale_name, 'Ecuador') AS locale_name, coalesce(description, 'Sin feriado') AS description,
           coalesce(transferred, false) AS transferred
    FROM joined
),
wide_dates AS (
    SELECT date, min(dcoilwtico) AS p FROM filled WHERE date IS NOT NULL GROUP BY date
),
wide_dates_nb AS (
    SELECT date, p,
           (last_value(CASE WHEN p IS NOT NULL THEN date END IGNORE NULLS) OVER wp - DATE '1970-01-01')::DOUBLE AS x0,
           last_value(p IGNORE NULLS) OVER wp AS y0,
           (first_value(CASE WHEN p IS NOT NULL THEN date END IGNORE NULLS) OVER wn - DATE '1970-01-01')::DOUBLE AS x1,
           first_value(p IGNORE NULLS) OVER wn AS y1
    FROM wide_dates
    WINDOW wp AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wn AS (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
wide_dates_line AS (
    SELECT date,
           CASE WHEN p IS NULL AND y0 IS NOT NULL AND y1 IS NOT NULL
                THEN y0 + (y1 - y0) * ((date - DATE '1970-01-01')::DOUBLE - x0) / (x1 - x0)
                ELSE p END AS v
    FROM wide_dates_nb
),
wide_dates_oil AS (
    SELECT date,
           coalesce(v,
                    first_value(v IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                    last_value(v IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS oil
    FROM wide_dates_line
),
oil_fixed AS (
    SELECT f.id, f.date, f.store_nbr, f.family, f.sales, f.onpromotion, f.city, f.state, f.store_type,
           f.cluster, f.transactions, coalesce(f.dcoilwtico, o.oil) AS dcoilwtico, f.holiday_type,
           f.locale, f.locale_name, f.description, f.transferred
    FROM filled f LEFT JOIN wide_dates_oil o ON f.date = o.date
),
sales_fixed AS (
    SELECT id, date, store_nbr, family,
           coalesce(sales, (SELECT avg(v) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n
                                                FROM (SELECT sales AS v FROM oil_fixed WHERE sales IS NOT NULL))
                            WHERE r IN ((n - 1) // 2, n // 2))) AS sales,
           onpromotion, city, state, store_type, cluster, transactions, dcoilwtico, holiday_type,
           locale, locale_name, description, transferred
    FROM oil_fixed
)
SELECT DISTINCT * FROM sales_fixed WHERE (SELECT n FROM joined_repeats) > 0
UNION ALL
SELECT * FROM sales_fixed WHERE (SELECT n FROM joined_repeats) = 0
