WITH ${shared/traffic}
SELECT * FROM phone_totals
