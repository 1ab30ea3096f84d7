SELECT target, mass, count(*) AS readings, regr_intercept(ln(counts), ln(altitude)) AS intercept,
    regr_slope(ln(counts), ln(altitude)) AS slope, regr_r2(ln(counts), ln(altitude)) AS r_squared
FROM samples WHERE altitude > 0 AND counts > 0 AND mass IS NOT NULL
GROUP BY target, mass
HAVING count(*) >= 3 AND count(DISTINCT counts) >= 2 AND max(altitude) >= 2 * min(altitude)
