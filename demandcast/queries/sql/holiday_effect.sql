WITH days AS (
    SELECT date, dow, is_weekend, is_holiday_revised AS is_holiday FROM (${calendar_build})
    WHERE date NOT IN (SELECT date FROM calendar_changes WHERE change_type = 'withdraw' AND date IS NOT NULL)
), used AS (SELECT * FROM (${energy_load}) JOIN days USING (date) WHERE kwhr IS NOT NULL), compared AS (
    SELECT h.date, h.dow, h.is_weekend, h.household_id, h.kwhr, avg(o.kwhr) AS usual
    FROM used AS h JOIN used AS o ON h.household_id = o.household_id AND h.dow = o.dow AND abs(h.date - o.date) <= 28
    WHERE h.is_holiday = 1 AND o.is_holiday = 0
    GROUP BY ALL
)
SELECT date, dow, is_weekend, count(*) AS n_households, avg(kwhr) AS holiday_kwhr, avg(usual) AS usual_kwhr,
       avg(kwhr - usual) AS extra_kwhr
FROM compared
GROUP BY ALL
