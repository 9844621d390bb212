WITH ${shared/dwells}
SELECT * FROM dwells
