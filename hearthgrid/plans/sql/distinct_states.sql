SELECT DISTINCT state FROM postal
