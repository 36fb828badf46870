"""The bill cleaning and reports written as DuckDB SQL over the raw tables.

Each constant is one complete query, named for what it computes, that states
the same result as the Spark job of that name in a second, independent form.
They read tables registered under their input names (``bill_rows``,
``unit_register``, ``export_log``).
"""

from __future__ import annotations

from pathlib import Path

BILL_CLEANING_CTES = (Path(__file__).with_name("bill_cleaning_ctes.sql")).read_text()

_MEASURES = "pemakaian_listrik, pemakaian_air, service_charge_base"
_BILL_COLS = f"export_id, line_no, trx_id, tanggal, tenant_id, properti_id, {_MEASURES}"

READ_BILL_EXPORT_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM records"
NULL_FAULT_TOKENS_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM faultless"
PARSE_LOCALE_NUMBERS_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM parsed"
DEDUP_KEEP_LAST_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM latest"
REPAIR_NEGATIVES_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM repaired"
IMPUTE_MEDIAN_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM imputed"
CAP_OUTLIERS_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM capped"
CLEAN_BILLS_SQL = BILL_CLEANING_CTES + f"SELECT {_BILL_COLS} FROM clean_bills"
PARSE_MIXED_DATES_SQL = CLEAN_BILLS_SQL
CURRENT_BILLS_SQL = BILL_CLEANING_CTES + (
    f"SELECT trx_id, export_id, line_no, tanggal, tenant_id, properti_id, {_MEASURES} FROM current_bills")

# Priced, rounded bills keyed to the date dimension (first appearance order).
_FACT_CTES = BILL_CLEANING_CTES + """,
priced AS (
    SELECT *,
        CAST(pemakaian_listrik * 1500 AS DECIMAL(24,4)) AS tagihan_listrik,
        CAST(pemakaian_air * 5000 AS DECIMAL(24,4)) AS tagihan_air,
        service_charge_base AS service_charge,
        CAST(pemakaian_listrik * 1500 * CAST(0.10 AS DECIMAL(3,2)) AS DECIMAL(24,5)) AS pajak_pju
    FROM clean_bills
),
totals AS (
    SELECT *, CAST(tagihan_listrik + tagihan_air + service_charge + pajak_pju AS DECIMAL(26,5)) AS biaya_akhir
    FROM priced
),
date_dim AS (
    SELECT row_number() OVER (ORDER BY first_export, first_line) AS id_waktu,
        tanggal AS tanggal_tagihan,
        strftime(tanggal, '%B') AS bulan,
        CAST(month(tanggal) AS INT) AS bulan_angka,
        'Q' || quarter(tanggal) AS kuartal,
        CAST(year(tanggal) AS VARCHAR) || '-Q' || quarter(tanggal) AS tahun_kuartal,
        strftime(tanggal, '%A') AS hari,
        CAST(year(tanggal) AS INT) AS tahun
    FROM (
        SELECT tanggal, arg_min(export_id, (export_id, line_no)) AS first_export,
               arg_min(line_no, (export_id, line_no)) AS first_line
        FROM clean_bills WHERE tanggal IS NOT NULL GROUP BY tanggal
    )
),
fact AS (
    SELECT t.export_id, t.line_no, t.trx_id, d.id_waktu, t.tenant_id AS id_tenant, t.properti_id AS id_properti,
        CAST(round(t.pemakaian_listrik, 2) AS DECIMAL(12,2)) AS pemakaian_listrik,
        CAST(round(t.tagihan_listrik, 2) AS DECIMAL(15,2)) AS tagihan_listrik,
        CAST(round(t.pemakaian_air, 2) AS DECIMAL(12,2)) AS pemakaian_air,
        CAST(round(t.tagihan_air, 2) AS DECIMAL(15,2)) AS tagihan_air,
        CAST(round(t.service_charge, 2) AS DECIMAL(15,2)) AS service_charge,
        CAST(round(t.pajak_pju, 2) AS DECIMAL(15,2)) AS pajak_pju,
        CAST(round(t.biaya_akhir, 2) AS DECIMAL(15,2)) AS biaya_akhir
    FROM totals t LEFT JOIN date_dim d ON d.tanggal_tagihan = t.tanggal
)
"""

PRICE_BILLS_SQL = _FACT_CTES + (
    f"SELECT trx_id, export_id, line_no, tanggal, tenant_id, properti_id, {_MEASURES}, "
    "tagihan_listrik, tagihan_air, service_charge, pajak_pju, biaya_akhir FROM totals")
USAGE_CHARGES_SQL = _FACT_CTES + "SELECT trx_id, tagihan_listrik, tagihan_air FROM totals"
SERVICE_AND_TAX_SQL = _FACT_CTES + "SELECT trx_id, service_charge, pajak_pju FROM totals"
BILL_TOTAL_SQL = _FACT_CTES + "SELECT trx_id, biaya_akhir FROM totals"
ROUND_FOR_STORAGE_SQL = _FACT_CTES + (
    "SELECT trx_id, pemakaian_listrik, tagihan_listrik, pemakaian_air, tagihan_air, service_charge, "
    "pajak_pju, biaya_akhir FROM fact")
LOOKUP_DATE_KEY_SQL = _FACT_CTES + (
    "SELECT c.trx_id, c.tanggal, d.id_waktu FROM clean_bills c "
    "LEFT JOIN date_dim d ON d.tanggal_tagihan = c.tanggal")
BUILD_DATE_DIM_SQL = _FACT_CTES + "SELECT * FROM date_dim"
BUILD_FACT_SQL = _FACT_CTES + (
    "SELECT id_waktu, id_tenant, id_properti, pemakaian_listrik, tagihan_listrik, pemakaian_air, "
    "tagihan_air, service_charge, pajak_pju, biaya_akhir FROM fact")

QUARTERLY_SUMMARY_SQL = _FACT_CTES + """
SELECT d.tahun, d.kuartal, d.tahun_kuartal,
    count(*) AS jumlah_transaksi,
    count(DISTINCT f.id_tenant) AS jumlah_tenant_aktif,
    CAST(sum(f.pemakaian_listrik) AS DECIMAL(25,2)) AS total_pemakaian_listrik,
    CAST(sum(f.pemakaian_air) AS DECIMAL(25,2)) AS total_pemakaian_air,
    CAST(sum(f.tagihan_listrik) AS DECIMAL(25,2)) AS total_tagihan_listrik,
    CAST(sum(f.tagihan_air) AS DECIMAL(25,2)) AS total_tagihan_air,
    CAST(sum(f.biaya_akhir) AS DECIMAL(25,2)) AS total_pendapatan,
    CAST(sum(f.biaya_akhir) AS DOUBLE) / count(*) AS rata_rata_tagihan
FROM fact f JOIN date_dim d ON d.id_waktu = f.id_waktu
GROUP BY d.tahun, d.kuartal, d.tahun_kuartal
"""

BUILD_UNIT_DIM_SQL = """
SELECT CAST(unit_id AS BIGINT) AS id_properti,
    regexp_replace(kode_blok, '^[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+|[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+$', '', 'g') AS kode_blok,
    CASE lower(t)
        WHEN 'pabrik besar' THEN 'Pabrik Besar' WHEN 'pabrik sedang' THEN 'Pabrik Sedang'
        WHEN 'gudang logistik' THEN 'Gudang Logistik' WHEN 'ruko komersial' THEN 'Ruko Komersial'
        WHEN 'kios bisnis' THEN 'Kios Bisnis' ELSE t END AS tipe_unit,
    CAST(round(CAST(CAST(luas_tanah AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS luas_tanah,
    CAST(round(CAST(CAST(luas_bangunan AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS luas_bangunan,
    kapasitas_listrik
FROM (SELECT *, regexp_replace(tipe_unit, '^[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+|[\\s\\x0b\\x1c-\\x1f\\x85\\p{Z}]+$', '', 'g') AS t
      FROM unit_register)
"""

TRX_ID_COLLISIONS_SQL = BILL_CLEANING_CTES + """
SELECT trx_id, count(*) AS rows,
    count(DISTINCT (tanggal, tenant_id, properti_id, pemakaian_listrik, pemakaian_air, service_charge_base)) AS distinct_rows,
    arg_max(export_id, (export_id, line_no)) AS kept_export_id,
    arg_max(line_no, (export_id, line_no)) AS kept_line_no
FROM records
GROUP BY trx_id
HAVING count(DISTINCT (tanggal, tenant_id, properti_id, pemakaian_listrik, pemakaian_air, service_charge_base)) > 1
"""

LATE_BILLS_SQL = BILL_CLEANING_CTES + """
SELECT c.trx_id, c.tanggal, c.export_id, p.period,
    CAST((CAST(left(p.period, 4) AS INT) * 12 + CAST(right(p.period, 2) AS INT))
         - (year(c.tanggal) * 12 + month(c.tanggal)) AS INT) AS months_late
FROM clean_bills c
JOIN (SELECT export_id, max(period) AS period FROM export_log GROUP BY export_id) p USING (export_id)
WHERE c.tanggal IS NOT NULL
  AND (CAST(left(p.period, 4) AS INT) * 12 + CAST(right(p.period, 2) AS INT))
      - (year(c.tanggal) * 12 + month(c.tanggal)) >= 1
"""

RESENT_EXPORTS_SQL = """
SELECT l.export_id, l.report_kind, l.deliveries, l.first_received_at, l.last_received_at,
    coalesce(r.repeated_rows, 0) AS repeated_rows
FROM (
    SELECT export_id, max(report_kind) AS report_kind, count(*) AS deliveries,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM export_log GROUP BY export_id HAVING count(*) > 1
) l
LEFT JOIN (
    SELECT export_id, count(*) - count(DISTINCT line_no) AS repeated_rows
    FROM (SELECT export_id, line_no FROM bill_rows UNION ALL SELECT export_id, line_no FROM tenant_report_lines)
    GROUP BY export_id
) r USING (export_id)
"""

UNIT_TYPE_SUMMARY_SQL = _FACT_CTES + """,
units AS (
""" + BUILD_UNIT_DIM_SQL + """
)
SELECT d.tahun, u.tipe_unit,
    count(DISTINCT f.id_properti) AS jumlah_unit,
    count(*) AS jumlah_transaksi,
    CAST(sum(f.pemakaian_listrik) AS DECIMAL(25,2)) AS total_pemakaian_listrik,
    CAST(sum(f.pemakaian_air) AS DECIMAL(25,2)) AS total_pemakaian_air,
    CAST(sum(f.biaya_akhir) AS DECIMAL(25,2)) AS total_pendapatan,
    CAST(sum(f.biaya_akhir) AS DOUBLE) / count(*) AS rata_rata_tagihan
FROM fact f
JOIN date_dim d ON d.id_waktu = f.id_waktu
JOIN units u ON u.id_properti = f.id_properti
GROUP BY d.tahun, u.tipe_unit
"""

UNIT_OCCUPANCY_SQL = _FACT_CTES + """,
units AS (
""" + BUILD_UNIT_DIM_SQL + """
)
SELECT u.tipe_unit,
    count(*) AS jumlah_unit,
    count(b.id_properti) AS unit_terisi,
    count(*) - count(b.id_properti) AS unit_kosong,
    CAST(count(b.id_properti) AS DOUBLE) / count(*) AS rasio_hunian
FROM units u
LEFT JOIN (SELECT DISTINCT id_properti FROM fact WHERE id_properti IS NOT NULL) b USING (id_properti)
GROUP BY u.tipe_unit
"""

CAPACITY_PRESSURE_SQL = _FACT_CTES + """,
units AS (
""" + BUILD_UNIT_DIM_SQL + """
),
per_month AS (
    SELECT r.properti_id AS id_properti, CAST(year(c.tanggal) AS INT) AS tahun,
        CAST(month(c.tanggal) AS INT) AS bulan_angka, sum(r.pemakaian_listrik) AS pemakaian_listrik,
        max(day(last_day(c.tanggal))) AS days
    FROM repaired r JOIN clean_bills c USING (trx_id)
    WHERE r.pemakaian_listrik IS NOT NULL AND c.tanggal IS NOT NULL
    GROUP BY ALL
)
SELECT p.id_properti, u.kode_blok, u.tipe_unit, u.kapasitas_listrik, p.tahun, p.bulan_angka,
    CAST(p.pemakaian_listrik AS DECIMAL(25,2)) AS pemakaian_listrik,
    CAST(u.kapasitas_listrik AS DOUBLE) / 1000 * 24 * p.days AS maks_kwh,
    CAST(p.pemakaian_listrik AS DOUBLE) / (CAST(u.kapasitas_listrik AS DOUBLE) / 1000 * 24 * p.days) AS faktor_beban
FROM per_month p JOIN units u USING (id_properti)
WHERE u.kapasitas_listrik > 0
  AND CAST(p.pemakaian_listrik AS DOUBLE) / (CAST(u.kapasitas_listrik AS DOUBLE) / 1000 * 24 * p.days) > 1
"""

EXPORT_FOOTER_RECONCILE_SQL = r"""
WITH tenant_lines AS (
    SELECT export_id, line_no, any_value(line) AS text,
        bool_or(line_no > 4 AND TRY_CAST(regexp_replace(
            CASE WHEN starts_with(line, '"') THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
                 ELSE split_part(line, ',', 1) END,
            '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS BIGINT) IS NOT NULL
            AND regexp_full_match(regexp_replace(
            CASE WHEN starts_with(line, '"') THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
                 ELSE split_part(line, ',', 1) END,
            '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '-?[0-9]+')) AS is_data
    FROM tenant_report_lines GROUP BY export_id, line_no
),
bill_lines AS (
    SELECT export_id, line_no, any_value(trx_id) AS text, bool_or(tenant_id IS NOT NULL) AS is_data
    FROM bill_rows GROUP BY export_id, line_no
),
lines AS (SELECT * FROM tenant_lines UNION ALL SELECT * FROM bill_lines),
per_file AS (
    SELECT export_id,
        count(*) FILTER (WHERE is_data) AS data_rows,
        coalesce(max(line_no) FILTER (WHERE is_data), 0) AS last_data,
        arg_max(TRY_CAST(regexp_extract(text, '^[^:]+:\s*([0-9]+)\s*$', 1) AS BIGINT), line_no)
            FILTER (WHERE regexp_full_match(text, '[^:]+:\s*[0-9]+\s*')) AS footer_n,
        max(line_no) FILTER (WHERE regexp_full_match(text, '[^:]+:\s*[0-9]+\s*')) AS footer_at
    FROM lines GROUP BY export_id
)
SELECT p.export_id, k.report_kind,
    CASE WHEN p.footer_at > p.last_data THEN p.footer_n END AS stated_rows,
    p.data_rows,
    coalesce(CASE WHEN p.footer_at > p.last_data THEN p.footer_n END = p.data_rows, false) AS ok
FROM per_file p
LEFT JOIN (SELECT export_id, max(report_kind) AS report_kind FROM export_log GROUP BY export_id) k USING (export_id)
"""

# Tenant export text: fields split by a quoted-CSV pattern, quotes removed,
# NA tokens and empty fields read as NULL, first field a whole-number id.
_WS = r"'^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$'"
_NA = ("'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
       "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', ''")

_TENANT_CTE_BODY = rf"""
tenant_fields AS (
    SELECT export_id, line_no,
        list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2
                      THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
    FROM tenant_report_lines
    WHERE line_no > 4 AND regexp_replace(line, {_WS}, '', 'g') <> ''
),
tenant_cells AS (
    SELECT export_id, line_no,
        CASE WHEN f[1] IN ({_NA}) THEN NULL ELSE regexp_replace(f[1], {_WS}, '', 'g') END AS id_text,
        CASE WHEN f[2] IN ({_NA}) THEN NULL ELSE f[2] END AS nama_perusahaan,
        CASE WHEN f[3] IN ({_NA}) THEN NULL ELSE f[3] END AS sektor_industri,
        CASE WHEN f[4] IN ({_NA}) THEN NULL ELSE f[4] END AS asal_negara
    FROM tenant_fields
),
tenant_records AS (
    SELECT export_id, line_no, TRY_CAST(id_text AS BIGINT) AS tenant_id, nama_perusahaan, sektor_industri, asal_negara
    FROM tenant_cells
    WHERE regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
),
tenant_master AS (
    SELECT tenant_id, r.n AS nama_perusahaan, r.s AS sektor_industri, r.c AS asal_negara,
        first_export_id, r.e AS last_export_id
    FROM (
        SELECT tenant_id, min(export_id) AS first_export_id,
            arg_max({{'n': nama_perusahaan, 's': sektor_industri, 'c': asal_negara, 'e': export_id}},
                    (export_id, line_no)) AS r
        FROM tenant_records GROUP BY tenant_id
    )
),
tenant_dim AS (
    SELECT tenant_id AS id_tenant,
        coalesce(nama_perusahaan, 'Tenant Tidak Diketahui') AS nama_perusahaan,
        CASE s WHEN 'mnfktur' THEN 'Manufaktur' WHEN 'LOGISTIK' THEN 'Logistik'
               WHEN 'elektronika' THEN 'Elektronik' ELSE s END AS sektor_industri,
        asal_negara
    FROM (SELECT *, regexp_replace(sektor_industri, {_WS}, '', 'g') AS s FROM tenant_master)
)
"""

TENANT_CTES = "WITH " + _TENANT_CTE_BODY

READ_TENANT_REPORT_SQL = TENANT_CTES + (
    "SELECT export_id, line_no, tenant_id, nama_perusahaan, sektor_industri, asal_negara FROM tenant_records")
TENANT_MASTER_MERGE_SQL = TENANT_CTES + "SELECT * FROM tenant_master"
BUILD_TENANT_DIM_SQL = TENANT_CTES + "SELECT * FROM tenant_dim"

# Fact, dimensions and units together, for the reports that join tenants.
_STAR_CTES = _FACT_CTES + "," + _TENANT_CTE_BODY + """,
units AS (
""" + BUILD_UNIT_DIM_SQL + """
)
"""

COUNTRY_SUMMARY_SQL = _STAR_CTES + """
SELECT t.asal_negara, count(DISTINCT f.id_tenant) AS jumlah_tenant, count(*) AS jumlah_transaksi,
    CAST(sum(f.biaya_akhir) AS DECIMAL(25,2)) AS total_pendapatan,
    CAST(sum(f.biaya_akhir) AS DOUBLE) / count(*) AS rata_rata_tagihan
FROM fact f JOIN tenant_dim t ON t.id_tenant = f.id_tenant
GROUP BY t.asal_negara
"""

TENANT_TOTALS_SQL = _STAR_CTES + """
SELECT t.nama_perusahaan, t.sektor_industri, t.asal_negara, count(*) AS jumlah_transaksi,
    CAST(sum(f.biaya_akhir) AS DECIMAL(25,2)) AS total_tagihan,
    CAST(sum(f.biaya_akhir) AS DOUBLE) / count(*) AS rata_rata_tagihan
FROM fact f JOIN tenant_dim t ON t.id_tenant = f.id_tenant
GROUP BY t.nama_perusahaan, t.sektor_industri, t.asal_negara
"""

TOP_TENANTS_SQL = _STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_tagihan DESC, nama_perusahaan, sektor_industri, asal_negara) AS INT)
        AS peringkat, *
FROM (
    SELECT t.nama_perusahaan, t.sektor_industri, t.asal_negara, count(*) AS jumlah_transaksi,
        CAST(sum(f.biaya_akhir) AS DECIMAL(25,2)) AS total_tagihan,
        CAST(sum(f.biaya_akhir) AS DOUBLE) / count(*) AS rata_rata_tagihan
    FROM fact f JOIN tenant_dim t ON t.id_tenant = f.id_tenant
    GROUP BY t.nama_perusahaan, t.sektor_industri, t.asal_negara
)
ORDER BY total_tagihan DESC, nama_perusahaan, sektor_industri, asal_negara
LIMIT 10
"""

SECTOR_MONTHLY_SUMMARY_SQL = _STAR_CTES + """
SELECT d.tahun, d.bulan, d.bulan_angka, d.kuartal, d.tahun_kuartal, t.sektor_industri,
    count(*) AS jumlah_transaksi,
    CAST(sum(f.pemakaian_listrik) AS DECIMAL(25,2)) AS total_pemakaian_listrik,
    CAST(sum(f.pemakaian_air) AS DECIMAL(25,2)) AS total_pemakaian_air,
    CAST(sum(f.biaya_akhir) AS DECIMAL(25,2)) AS total_pendapatan,
    CAST(sum(f.biaya_akhir) AS DOUBLE) / count(*) AS rata_rata_tagihan
FROM fact f
JOIN date_dim d ON d.id_waktu = f.id_waktu
JOIN tenant_dim t ON t.id_tenant = f.id_tenant
GROUP BY d.tahun, d.bulan, d.bulan_angka, d.kuartal, d.tahun_kuartal, t.sektor_industri
"""

ORDER_BY_PERIOD_SQL = SECTOR_MONTHLY_SUMMARY_SQL + "ORDER BY tahun, bulan_angka, sektor_industri NULLS FIRST\n"

MONTHLY_REVENUE_SQL = _STAR_CTES + """
SELECT d.tahun, d.kuartal, d.bulan_angka, count(*) AS jumlah_transaksi,
    CAST(sum(f.biaya_akhir) AS DECIMAL(25,2)) AS total_pendapatan
FROM fact f
JOIN date_dim d ON d.id_waktu = f.id_waktu
JOIN tenant_dim t ON t.id_tenant = f.id_tenant
JOIN units u ON u.id_properti = f.id_properti
GROUP BY d.tahun, d.kuartal, d.bulan_angka
"""

FIND_ORPHANS_SQL = _STAR_CTES + """
SELECT 'id_waktu' AS key_column, 'dim_waktu' AS dimension,
    count(*) FILTER (WHERE f.id_waktu IS NOT NULL AND f.id_waktu NOT IN (SELECT id_waktu FROM date_dim)) AS bad_rows
FROM fact f
UNION ALL
SELECT 'id_tenant', 'dim_tenant',
    count(*) FILTER (WHERE f.id_tenant IS NOT NULL AND f.id_tenant NOT IN (SELECT id_tenant FROM tenant_dim))
FROM fact f
UNION ALL
SELECT 'id_properti', 'dim_unit_properti',
    count(*) FILTER (WHERE f.id_properti IS NOT NULL AND f.id_properti NOT IN (SELECT id_properti FROM units))
FROM fact f
"""

JOIN_DIMENSIONS_SQL = _STAR_CTES + """
SELECT f.id_fakta_tagihan, f.id_tenant, d.tanggal_tagihan, d.bulan, d.bulan_angka, d.kuartal,
    d.tahun_kuartal, d.tahun, t.nama_perusahaan, t.sektor_industri, t.asal_negara,
    f.pemakaian_listrik, f.tagihan_listrik, f.pemakaian_air, f.tagihan_air, f.service_charge,
    f.pajak_pju, f.biaya_akhir
FROM (SELECT *, row_number() OVER (ORDER BY export_id, line_no) AS id_fakta_tagihan FROM fact) f
JOIN date_dim d ON d.id_waktu = f.id_waktu
JOIN tenant_dim t ON t.id_tenant = f.id_tenant
"""

STANDARDIZE_LABELS_SQL = TENANT_CTES + rf"""
SELECT tenant_id, nama_perusahaan, fixed AS sektor_industri, asal_negara,
    fixed IS DISTINCT FROM sektor_industri AS changed
FROM (
    SELECT *, CASE s WHEN 'mnfktur' THEN 'Manufaktur' WHEN 'LOGISTIK' THEN 'Logistik'
                     WHEN 'elektronika' THEN 'Elektronik' ELSE s END AS fixed
    FROM (SELECT *, regexp_replace(sektor_industri, {_WS}, '', 'g') AS s FROM tenant_master)
)
"""

FILL_MISSING_LABEL_SQL = TENANT_CTES + (
    "SELECT id_tenant AS tenant_id, nama_perusahaan, sektor_industri, asal_negara FROM tenant_dim")

REVENUE_BRIDGE_SQL = _FACT_CTES + """,
lease_months AS (
    SELECT d.tahun * 12 + d.bulan_angka AS m, coalesce(f.id_tenant, -1) AS t, coalesce(f.id_properti, -1) AS u,
        sum(coalesce(f.tagihan_listrik, 0) + coalesce(f.pajak_pju, 0)) AS power,
        sum(coalesce(f.tagihan_air, 0)) AS water, sum(coalesce(f.biaya_akhir, 0)) AS total
    FROM fact f JOIN date_dim d USING (id_waktu) GROUP BY ALL
),
pairs AS (
    SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM lease_months)
),
spans AS (SELECT t, u, min(m) AS first, max(m) AS last FROM lease_months GROUP BY t, u),
sides AS (
    SELECT p.m, p.before, s.first, s.last, a.total AS now, b.total AS old, a.power - b.power AS power,
        a.water - b.water AS water
    FROM pairs p CROSS JOIN spans s
    LEFT JOIN lease_months a ON a.m = p.m AND a.t = s.t AND a.u = s.u
    LEFT JOIN lease_months b ON b.m = p.before AND b.t = s.t AND b.u = s.u
    WHERE a.m IS NOT NULL OR b.m IS NOT NULL
),
sums AS (
    SELECT m, coalesce(sum(old), 0) AS old, coalesce(sum(now), 0) AS now,
        coalesce(sum(now) FILTER (first = m), 0) AS gained,
        -coalesce(sum(old) FILTER (last = before), 0) AS ended,
        coalesce(sum(now) FILTER (old IS NULL AND first < m), 0)
            - coalesce(sum(old) FILTER (now IS NULL AND last > before), 0) AS missed,
        coalesce(sum(power), 0) AS power, coalesce(sum(water), 0) AS water,
        coalesce(sum(now - old), 0) AS both_
    FROM sides GROUP BY m
)
SELECT CAST((m - 1) // 12 AS INT) AS tahun, CAST((m - 1) % 12 + 1 AS INT) AS bulan_angka,
    CAST(old AS DECIMAL(25,2)) AS pendapatan_lalu, CAST(gained AS DECIMAL(25,2)) AS sewa_baru,
    CAST(ended AS DECIMAL(25,2)) AS sewa_berakhir, CAST(missed AS DECIMAL(25,2)) AS sewa_terlewat,
    CAST(power AS DECIMAL(25,2)) AS listrik, CAST(water AS DECIMAL(25,2)) AS air,
    CAST(both_ - power - water AS DECIMAL(25,2)) AS layanan, CAST(now AS DECIMAL(25,2)) AS pendapatan
FROM sums
"""

UNIT_BENCHMARK_SQL = BILL_CLEANING_CTES + """,
units AS (
""" + BUILD_UNIT_DIM_SQL + """
),
readings AS (
    SELECT c.properti_id, CAST(year(c.tanggal) AS INT) AS tahun, x.meter, x.v
    FROM repaired r JOIN clean_bills c USING (trx_id),
        LATERAL (SELECT 'listrik' AS meter, r.pemakaian_listrik AS v
                 UNION ALL SELECT 'air', r.pemakaian_air) x
    WHERE c.tanggal IS NOT NULL AND x.v >= 0
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY properti_id, tahun, meter ORDER BY v) AS r,
        count(*) OVER (PARTITION BY properti_id, tahun, meter) AS n
    FROM readings
),
usual AS (
    SELECT p.properti_id AS id_properti, p.tahun, p.meter, u.tipe_unit,
        -- Whole ten-thousandths, halves rounded up, without a division of decimals.
        CAST((CAST((min(p.v) + max(p.v)) * 10000 AS HUGEINT) * 100 + CAST(any_value(u.luas_bangunan) * 100 AS HUGEINT))
            // (2 * CAST(any_value(u.luas_bangunan) * 100 AS HUGEINT)) AS DECIMAL(26,0)) AS units_
    FROM places p JOIN units u ON u.id_properti = p.properti_id
    WHERE p.r IN ((p.n + 1) // 2, p.n // 2 + 1) AND u.tipe_unit IS NOT NULL AND u.luas_bangunan > 0
    GROUP BY ALL
)
SELECT a.id_properti, a.tahun, a.meter, a.tipe_unit,
    CAST(a.units_ * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(22,4)) AS per_m2,
    count(b.id_properti) AS pembanding,
    CASE WHEN count(b.id_properti) > 0
         THEN CAST(count(*) FILTER (b.units_ < a.units_) AS DOUBLE) / count(b.id_properti) END AS persentil
FROM usual a LEFT JOIN usual b ON b.tipe_unit = a.tipe_unit AND b.tahun = a.tahun AND b.meter = a.meter
    AND b.id_properti <> a.id_properti
GROUP BY ALL
"""

_MEANT = "CAST(replace(regexp_extract(t_{0}, '[-0-9].*'), ',', '') AS DECIMAL(18,4))"
_CHARGE = "round({0} * 1650 + {1} * 5000 + {2}, 2)"

MISREAD_NUMBERS_SQL = BILL_CLEANING_CTES + """,
texts AS (
    SELECT DISTINCT ON (trx_id) trx_id,
        trim(pemakaian_listrik) AS t_e, trim(pemakaian_air) AS t_w, trim(service_charge_base) AS t_s
    FROM records ORDER BY trx_id, export_id DESC, line_no DESC
),
flagged AS (
    SELECT *, regexp_full_match(t_e, p) AS e, regexp_full_match(t_w, p) AS w, regexp_full_match(t_s, p) AS s
    FROM texts, (SELECT '((Rp|RP)[.]?[ ]*)?-?[0-9]{1,3}(,[0-9]{3}[.][0-9]+|(,[0-9]{3}){2,}([.][0-9]+)?)' AS p)
),
meant AS (
    SELECT c.*, concat_ws(',', CASE WHEN e THEN 'pemakaian_listrik' END, CASE WHEN w THEN 'pemakaian_air' END,
                          CASE WHEN s THEN 'service_charge_base' END) AS salah_baca,
        CASE WHEN e THEN least(abs(""" + _MEANT.format("e") + """), 50000) ELSE c.pemakaian_listrik END AS new_e,
        CASE WHEN w THEN """ + _MEANT.format("w") + """ ELSE c.pemakaian_air END AS new_w,
        CASE WHEN s THEN """ + _MEANT.format("s") + """ ELSE c.service_charge_base END AS new_s
    FROM flagged JOIN clean_bills c USING (trx_id) WHERE e OR w OR s
)
SELECT trx_id, tanggal, tenant_id AS id_tenant, properti_id AS id_properti, salah_baca,
    CAST(""" + _CHARGE.format("pemakaian_listrik", "pemakaian_air", "service_charge_base") + """ AS DECIMAL(15,2)) AS biaya_akhir,
    CAST(""" + _CHARGE.format("new_e", "new_w", "new_s") + """ AS DECIMAL(15,2)) AS biaya_benar,
    CAST(""" + _CHARGE.format("new_e", "new_w", "new_s") + " - " + _CHARGE.format(
        "pemakaian_listrik", "pemakaian_air", "service_charge_base") + """ AS DECIMAL(16,2)) AS selisih
FROM meant
"""
