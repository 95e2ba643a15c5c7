-- One row per registration from its latest file; registrations with conflicting rows there are left out.
WITH d AS (SELECT DISTINCT *, CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})', 1) AS INTEGER) AS fy FROM exam_entries),
latest AS (SELECT * FROM d QUALIFY fy = max(fy) OVER (PARTITION BY NU_INSCRICAO)),
single AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY NU_INSCRICAO) = 1)
SELECT NU_INSCRICAO, NU_ANO, NU_NOTA_CN, NU_NOTA_CH, NU_NOTA_LC, NU_NOTA_MT, NU_NOTA_REDACAO, TX_RESPOSTAS_MT, Q005, SOURCE_FILE FROM single
