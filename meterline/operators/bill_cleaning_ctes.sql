-- Bill cleaning written for DuckDB over the raw bill_rows table, as an
-- independent statement of what the Spark cleaning computes.  Each stage is a
-- CTE named after the step; a query appends its own final SELECT.
-- Edge white space: ASCII white space, file/group/record/unit separators,
-- next line and every Unicode separator (no-break, en/em, ideographic, ...).
WITH
records AS (
    SELECT
        export_id, line_no,
        CASE WHEN regexp_full_match(t_trx, '-?[0-9]+') THEN TRY_CAST(t_trx AS BIGINT) END AS trx_id,
        tanggal,
        CASE WHEN regexp_full_match(t_ten, '-?[0-9]+') THEN TRY_CAST(t_ten AS BIGINT) END AS tenant_id,
        CASE WHEN regexp_full_match(t_pro, '-?[0-9]+') THEN TRY_CAST(t_pro AS BIGINT) END AS properti_id,
        pemakaian_listrik, pemakaian_air, service_charge_base
    FROM (
        SELECT *,
            regexp_replace(trx_id, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t_trx,
            regexp_replace(tenant_id, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t_ten,
            regexp_replace(properti_id, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t_pro
        FROM bill_rows
    )
    WHERE regexp_full_match(t_trx, '-?[0-9]+') AND TRY_CAST(t_trx AS BIGINT) IS NOT NULL
),
faultless AS (
    SELECT row_number() OVER () AS rid, export_id, line_no, trx_id, tanggal, tenant_id, properti_id,
        CASE WHEN NOT regexp_matches(upper(pemakaian_listrik), 'RUSAK|MATI|N/A|CATATAN') THEN pemakaian_listrik END AS pemakaian_listrik,
        CASE WHEN NOT regexp_matches(upper(pemakaian_air), 'RUSAK|MATI|N/A|CATATAN') THEN pemakaian_air END AS pemakaian_air,
        CASE WHEN NOT regexp_matches(upper(service_charge_base), 'RUSAK|MATI|N/A|CATATAN') THEN service_charge_base END AS service_charge_base
    FROM records
),
cells AS (
    SELECT rid, m, regexp_replace(
            replace(replace(replace(
                regexp_replace(v, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'),
                'Rp.', ''), 'Rp', ''), 'RP', ''),
            '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS s
    FROM (
        SELECT rid, 'pemakaian_listrik' AS m, pemakaian_listrik AS v FROM faultless
        UNION ALL SELECT rid, 'pemakaian_air', pemakaian_air FROM faultless
        UNION ALL SELECT rid, 'service_charge_base', service_charge_base FROM faultless
    )
),
resolved AS (
    SELECT rid, m, s, tail, dots,
        CASE
            WHEN contains(s, ',') THEN replace(replace(s, '.', ''), ',', '.')
            WHEN dots = 0 THEN s
            WHEN length(tail) = 3 THEN replace(s, '.', '')
            WHEN length(tail) IN (1, 2) THEN replace(left(s, length(s) - length(tail) - 1), '.', '') || '.' || tail
            WHEN dots > 1 THEN replace(s, '.', '')
            ELSE s
        END AS numeral
    FROM (
        SELECT *, string_split(s, '.')[-1] AS tail, len(string_split(s, '.')) - 1 AS dots FROM cells
    )
),
values_ AS (
    SELECT rid, m,
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(t AS DECIMAL(18,4)) END AS x
    FROM (
        SELECT *, regexp_replace(numeral, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS t
        FROM resolved
    )
),
parsed AS (
    SELECT f.export_id, f.line_no, f.trx_id, f.tanggal, f.tenant_id, f.properti_id,
        e.x AS pemakaian_listrik, a.x AS pemakaian_air, c.x AS service_charge_base
    FROM faultless f
    JOIN values_ e ON e.m = 'pemakaian_listrik' AND e.rid = f.rid
    JOIN values_ a ON a.m = 'pemakaian_air' AND a.rid = f.rid
    JOIN values_ c ON c.m = 'service_charge_base' AND c.rid = f.rid
),
latest AS (
    SELECT DISTINCT ON (trx_id) * FROM parsed ORDER BY trx_id, export_id DESC, line_no DESC
),
repaired AS (
    SELECT export_id, line_no, trx_id, tanggal, tenant_id, properti_id,
        abs(pemakaian_listrik) AS pemakaian_listrik, pemakaian_air, service_charge_base
    FROM latest
),
ranked AS (
    SELECT m, x, row_number() OVER (PARTITION BY m ORDER BY x) AS r, count(*) OVER (PARTITION BY m) AS n
    FROM (
        SELECT 'pemakaian_listrik' AS m, pemakaian_listrik AS x FROM repaired WHERE pemakaian_listrik IS NOT NULL
        UNION ALL SELECT 'pemakaian_air', pemakaian_air FROM repaired WHERE pemakaian_air IS NOT NULL
        UNION ALL SELECT 'service_charge_base', service_charge_base FROM repaired WHERE service_charge_base IS NOT NULL
    )
),
medians AS (
    SELECT m, round((min(x) + max(x)) * CAST(0.5 AS DECIMAL(2,1)), 4) AS med
    FROM ranked
    WHERE r IN ((n + 1) // 2, n // 2 + 1)
    GROUP BY m
),
imputed AS (
    SELECT export_id, line_no, trx_id, tanggal, tenant_id, properti_id,
        coalesce(pemakaian_listrik, (SELECT CAST(med AS DECIMAL(18,4)) FROM medians WHERE m = 'pemakaian_listrik')) AS pemakaian_listrik,
        coalesce(pemakaian_air, (SELECT CAST(med AS DECIMAL(18,4)) FROM medians WHERE m = 'pemakaian_air')) AS pemakaian_air,
        coalesce(service_charge_base, (SELECT CAST(med AS DECIMAL(18,4)) FROM medians WHERE m = 'service_charge_base')) AS service_charge_base
    FROM repaired
),
capped AS (
    SELECT export_id, line_no, trx_id, tanggal, tenant_id, properti_id,
        CASE WHEN pemakaian_listrik > 50000 THEN CAST(50000 AS DECIMAL(18,4)) ELSE pemakaian_listrik END AS pemakaian_listrik,
        pemakaian_air, service_charge_base
    FROM imputed
),
dated AS (
    SELECT export_id, line_no, trx_id,
        CASE
            WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d AS DATE)
            WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN coalesce(
                TRY_CAST(printf('%s-%02d-%02d', split_part(d, '/', 3), CAST(split_part(d, '/', 2) AS INT), CAST(split_part(d, '/', 1) AS INT)) AS DATE),
                TRY_CAST(printf('%s-%02d-%02d', split_part(d, '/', 3), CAST(split_part(d, '/', 1) AS INT), CAST(split_part(d, '/', 2) AS INT)) AS DATE))
        END AS tanggal,
        tenant_id, properti_id, pemakaian_listrik, pemakaian_air, service_charge_base, stage
    FROM (
        SELECT *, 'capped' AS stage,
            regexp_replace(tanggal, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS d
        FROM capped
        UNION ALL
        SELECT *, 'latest' AS stage,
            regexp_replace(tanggal, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS d
        FROM latest
    )
),
clean_bills AS (
    SELECT * EXCLUDE (stage) FROM dated WHERE stage = 'capped'
),
current_bills AS (
    SELECT * EXCLUDE (stage) FROM dated WHERE stage = 'latest'
)
