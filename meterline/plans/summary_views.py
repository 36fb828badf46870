"""The four summary views of the warehouse, as SQL over its published tables.

``{db}`` is the database that holds ``fact_tagihan_utilitas``, ``dim_waktu``
and ``dim_tenant``.  Bills are summed per tenant before the tenants are joined.
"""

from __future__ import annotations

QUARTERS_SQL = """
SELECT CAST(tahun AS INT) AS tahun, kuartal, tahun_kuartal,
    count(*) AS jumlah_transaksi, count(DISTINCT id_tenant) AS jumlah_tenant_aktif,
    CAST(sum(pemakaian_listrik) AS DECIMAL(25,2)) AS total_pemakaian_listrik,
    CAST(sum(pemakaian_air) AS DECIMAL(25,2)) AS total_pemakaian_air,
    CAST(sum(tagihan_listrik) AS DECIMAL(25,2)) AS total_tagihan_listrik,
    CAST(sum(tagihan_air) AS DECIMAL(25,2)) AS total_tagihan_air,
    CAST(sum(biaya_akhir) AS DECIMAL(25,2)) AS total_pendapatan,
    CAST(sum(biaya_akhir) AS DOUBLE) / count(*) AS rata_rata_tagihan
FROM {db}.fact_tagihan_utilitas JOIN {db}.dim_waktu USING (id_waktu)
GROUP BY tahun, kuartal, tahun_kuartal
ORDER BY tahun, kuartal
"""

SECTORS_BY_MONTH_SQL = """
WITH per_tenant AS (
    SELECT id_tenant, tahun, bulan, bulan_angka, kuartal, tahun_kuartal, count(*) AS n,
        sum(pemakaian_listrik) AS listrik, sum(pemakaian_air) AS air, sum(biaya_akhir) AS biaya
    FROM {db}.fact_tagihan_utilitas JOIN {db}.dim_waktu USING (id_waktu)
    GROUP BY id_tenant, tahun, bulan, bulan_angka, kuartal, tahun_kuartal
)
SELECT CAST(tahun AS INT) AS tahun, bulan, CAST(bulan_angka AS INT) AS bulan_angka, kuartal, tahun_kuartal,
    sektor_industri, sum(n) AS jumlah_transaksi,
    CAST(sum(listrik) AS DECIMAL(25,2)) AS total_pemakaian_listrik,
    CAST(sum(air) AS DECIMAL(25,2)) AS total_pemakaian_air,
    CAST(sum(biaya) AS DECIMAL(25,2)) AS total_pendapatan,
    CAST(sum(biaya) AS DOUBLE) / sum(n) AS rata_rata_tagihan
FROM per_tenant JOIN {db}.dim_tenant USING (id_tenant)
GROUP BY tahun, bulan, bulan_angka, kuartal, tahun_kuartal, sektor_industri
ORDER BY tahun, bulan_angka, sektor_industri NULLS FIRST
"""

_PER_TENANT = """
WITH per_tenant AS (
    SELECT id_tenant, count(*) AS n, sum(biaya_akhir) AS biaya FROM {db}.fact_tagihan_utilitas GROUP BY id_tenant
)"""

COUNTRIES_SQL = _PER_TENANT + """
SELECT asal_negara, count(*) AS jumlah_tenant, sum(n) AS jumlah_transaksi,
    CAST(sum(biaya) AS DECIMAL(25,2)) AS total_pendapatan, CAST(sum(biaya) AS DOUBLE) / sum(n) AS rata_rata_tagihan
FROM per_tenant JOIN {db}.dim_tenant USING (id_tenant)
GROUP BY asal_negara
"""

TOP_TENANTS_SQL = _PER_TENANT + """,
top AS (
    SELECT nama_perusahaan, sektor_industri, asal_negara, sum(n) AS jumlah_transaksi,
        CAST(sum(biaya) AS DECIMAL(25,2)) AS total_tagihan, CAST(sum(biaya) AS DOUBLE) / sum(n) AS rata_rata_tagihan
    FROM per_tenant JOIN {db}.dim_tenant USING (id_tenant)
    GROUP BY nama_perusahaan, sektor_industri, asal_negara
    ORDER BY total_tagihan DESC, nama_perusahaan, sektor_industri, asal_negara
    LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY total_tagihan DESC, nama_perusahaan, sektor_industri, asal_negara) AS INT)
    AS peringkat, *
FROM top
ORDER BY peringkat
"""

SUMMARY_VIEWS: dict[str, str] = {
    "vw_ringkasan_kuartal": QUARTERS_SQL,
    "vw_ringkasan_sektor_bulanan": SECTORS_BY_MONTH_SQL,
    "vw_ringkasan_negara": COUNTRIES_SQL,
    "vw_top_tenant": TOP_TENANTS_SQL,
}
