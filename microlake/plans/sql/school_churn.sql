-- Schools that appear and disappear between consecutive census years.
WITH p AS (SELECT DISTINCT CAST(NU_ANO_CENSO AS INTEGER) AS y, CO_ENTIDADE FROM school_census),
yrs AS (SELECT DISTINCT y FROM p)
SELECT CAST(cur.y AS VARCHAR) AS NU_ANO_CENSO,
       (SELECT count(*) FROM p a WHERE a.y = cur.y AND NOT EXISTS (SELECT 1 FROM p b WHERE b.y = cur.y - 1 AND b.CO_ENTIDADE = a.CO_ENTIDADE)) AS novas,
       (SELECT count(*) FROM p a WHERE a.y = cur.y - 1 AND NOT EXISTS (SELECT 1 FROM p b WHERE b.y = cur.y AND b.CO_ENTIDADE = a.CO_ENTIDADE)) AS fechadas
FROM yrs cur WHERE EXISTS (SELECT 1 FROM yrs prev WHERE prev.y = cur.y - 1)
