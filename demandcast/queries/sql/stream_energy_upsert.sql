SELECT * FROM (${readings_of_any_date}) WHERE date BETWEEN DATE '2012-01-01' AND DATE '2014-02-27'
