-- The warehouse's terms in DuckDB SQL: good lines, countries, rates and facts.
WITH run_dates AS (
    SELECT DATE '2009-12-01' + range::INT AS run_date FROM range(739)
),
delivered AS (
    SELECT run_date, landed_at
    FROM run_dates
    JOIN source_objects
      ON object_key = strftime(run_date, 'transactions/%Y/%Y-%m-%d__transactions.gz')
),

-- Landed CSV files, cut into rows and fields by pattern.
inbox AS (
    SELECT object_key, csv_text,
           TRY_CAST(regexp_extract(object_key, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 2) AS DATE)
               AS file_date
    FROM inbox_files
),
inbox_rows AS (
    SELECT object_key, file_date,
           unnest(regexp_extract_all(csv_text, '("[^"]*"|[^"\n])+')[2:]) AS text
    FROM inbox
),
inbox_records AS (
    SELECT object_key, file_date,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(regexp_replace(text, '\r$', '') || ',',
                                        '(("[^"]*")+|[^",]*),', 1)] AS fields
    FROM inbox_rows
    WHERE text <> chr(13)
),

-- Lines from every source are judged by the same rules.
text_lines AS NOT MATERIALIZED (
    SELECT source, object_key, delivery_id, file_date,
           [CASE WHEN NOT regexp_full_match(f, '[ \t\r\n]*') THEN f END FOR f IN fields] AS f
    FROM (
        SELECT 'first' AS source, file_date,
               [invoice_id, stock_code, description, quantity,
                invoice_date, price, customer_id, country] AS fields
        FROM transaction_lines
        UNION ALL BY NAME
        SELECT 'resent' AS source, file_date, delivery_id,
               [invoice_id, stock_code, description, quantity,
                invoice_date, price, customer_id, country] AS fields
        FROM resent_lines
        UNION ALL BY NAME
        SELECT 'inbox' AS source, * FROM inbox_records WHERE len(fields) = 8
    )
),
typed_lines AS NOT MATERIALIZED (
    SELECT text_lines.*, f[1] AS invoice_id, f[2] AS stock_code, f[3] AS description,
           CASE WHEN regexp_full_match(f[4], ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(f[4] AS INT) END AS quantity,
           CASE WHEN regexp_full_match(f[5],
                    ' *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)? *')
                THEN TRY_CAST(trim(f[5]) AS TIMESTAMP) END AS invoice_date,
           CASE WHEN regexp_full_match(f[6], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(f[6]) AS DECIMAL(12, 2)) END AS price,
           CASE WHEN regexp_full_match(f[7], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(f[7]) AS DECIMAL(18, 0))::BIGINT END AS customer_id,
           f[8] AS country
    FROM text_lines
),
judged_lines AS NOT MATERIALIZED (
    SELECT *,
           concat_ws(',',
               CASE WHEN length(invoice_id) > 50 THEN 'invoice_id' END,
               CASE WHEN length(stock_code) > 50 THEN 'stock_code' END,
               CASE WHEN length(description) > 255 THEN 'description' END,
               CASE WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
               CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
               CASE WHEN f[6] IS NOT NULL AND price IS NULL THEN 'price' END,
               CASE WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN length(country) > 255 THEN 'country' END) AS bad_columns,
           bad_columns = '' AS good,
           invoice_date::DATE AS day,
           date_trunc('month', invoice_date)::DATE AS month,
           epoch(invoice_date)::BIGINT AS date_id,
           price::DECIMAL(20, 2) * quantity AS amount,
           upper(country) AS market
    FROM typed_lines
),
staged AS (SELECT * FROM judged_lines WHERE source = 'first'),
lines AS (SELECT * FROM staged WHERE good),
purchases AS (SELECT * FROM lines WHERE price > 0 AND quantity > 0),
deliveries_in_force AS (
    SELECT file_date, max(delivery_id) AS delivery_id FROM resent_lines GROUP BY ALL
),

country_editions AS (
    SELECT edition, f[1] AS entity, f[2] AS currency, f[3] AS alpha_code,
           CASE WHEN regexp_full_match(f[4], ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(f[4] AS SMALLINT) END AS numeric_code,
           CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(f[5] AS SMALLINT) END AS minor_unit,
           row_number() OVER (PARTITION BY edition
               ORDER BY entity, alpha_code, currency, numeric_code, minor_unit) AS country_id
    FROM (
        SELECT edition,
               [CASE WHEN NOT regexp_full_match(f, '[ \t\r\n]*') THEN f END
                FOR f IN [entity, currency, alpha_code, numeric_code, minor_unit]] AS f
        FROM (SELECT 'now' AS edition, * FROM country_list
              UNION ALL SELECT 'next', * FROM country_list_next)
    )
    WHERE coalesce(greatest(length(entity), length(currency)), 0) <= 100
      AND coalesce(length(alpha_code), 0) <= 3
      AND (f[4] IS NULL OR numeric_code IS NOT NULL)
      AND (f[5] IS NULL OR minor_unit IS NOT NULL)
),
countries AS (SELECT * EXCLUDE (edition) FROM country_editions WHERE edition = 'now'),
next_countries AS (SELECT * EXCLUDE (edition) FROM country_editions WHERE edition = 'next'),

usable_responses AS (
    SELECT response_id, request_date, body -> 'rates' AS members,
           TRY_CAST(body ->> 'date' AS DATE) AS rate_date,
           response_id = max(response_id) OVER (PARTITION BY request_date) AS is_current
    FROM (SELECT *, TRY_CAST(json_text AS JSON) AS body FROM fx_responses)
    WHERE (body ->> 'base') = 'GBP' AND json_type(body -> 'rates') = 'OBJECT'
      AND regexp_full_match(body ->> 'date', ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND rate_date IS NOT NULL
),
rate_rows AS (
    SELECT * EXCLUDE (asked, answered),
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(text) AS DECIMAL(18, 10)) END AS rates,
           CASE WHEN regexp_full_match(answered, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                THEN TRY_CAST(answered AS DATE) END AS date,
           CASE WHEN regexp_full_match(asked, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                THEN TRY_CAST(asked AS DATE) END AS file_date,
           coalesce(NOT regexp_full_match(exchange, '[ \t\r\n]*') AND length(exchange) <= 3
                    AND base = 'GBP' AND date IS NOT NULL AND file_date IS NOT NULL
                    AND (rates IS NOT NULL OR regexp_full_match(coalesce(text, ''), '[ \t\r\n]*')),
                    false) AS good,
           CASE WHEN strlen(exchange) BETWEEN 1 AND 3 THEN
               ('0x1' || hex(exchange))::BIGINT * 3652059 + (file_date - DATE '0001-01-01')
           END AS rate_id
    FROM (
        SELECT response_id, is_current, member.key AS exchange, 'GBP' AS base,
               member.value ->> '$' AS text, rate_date::TEXT AS answered, request_date::TEXT AS asked
        FROM usable_responses, json_each(members) AS member
        QUALIFY row_number() OVER (PARTITION BY response_id, member.key ORDER BY member.id DESC) = 1
        UNION ALL BY NAME
        SELECT delivery_id, exchange_code AS exchange, base, rates AS text,
               rate_date AS answered, file_date AS asked
        FROM resent_rates
    )
),
entries AS (SELECT * FROM rate_rows WHERE response_id IS NOT NULL),
rates AS (
    SELECT rate_id, response_id, exchange, base, rates, date, file_date
    FROM entries WHERE is_current AND good
),
winners AS (
    SELECT rate_id, exchange, rates, date, file_date
    FROM rate_rows WHERE delivery_id IS NOT NULL AND good
    QUALIFY row_number() OVER (PARTITION BY exchange, file_date
                               ORDER BY delivery_id DESC, rates DESC NULLS LAST, date DESC) = 1
),

all_facts AS NOT MATERIALIZED (
    SELECT l.*, c.country_id, c.alpha_code, c.minor_unit, r.rate_id, r.exchange AS local_currency,
           r.rates, round(l.amount * r.rates, 2) AS local_amount
    FROM judged_lines l
    LEFT JOIN countries c ON c.entity = l.market
    LEFT JOIN rates r ON r.exchange = c.alpha_code AND r.file_date = l.day
    WHERE l.good
),
facts AS (SELECT * FROM all_facts WHERE source = 'first'),
-- The ids of dates that are one shard, as all in the samples are.
numbered_facts AS (
    SELECT l.*, c.country_id, c.alpha_code, r.rate_id, r.exchange AS local_currency, r.rates,
           round(l.amount * r.rates, 2) AS local_amount,
           (l.file_date - DATE '0001-01-01') + 3652059 * (256 * turn + coalesce(place, 0)) AS id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date
            ORDER BY date_id, invoice_id NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
                     quantity NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST,
                     country NULLS FIRST) - 1 AS turn
        FROM lines
    ) l
    LEFT JOIN (
        SELECT *, country_id - min(country_id) OVER (PARTITION BY entity) AS place FROM countries
    ) c ON c.entity = l.market
    LEFT JOIN rates r ON r.exchange = c.alpha_code AND r.file_date = l.day
),
facts_after_resending AS (
    SELECT * FROM facts ANTI JOIN deliveries_in_force USING (file_date)
    UNION ALL
    SELECT * FROM all_facts SEMI JOIN deliveries_in_force USING (file_date, delivery_id)
)
