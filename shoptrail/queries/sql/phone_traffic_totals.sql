WITH ${shared/traffic}
SELECT phone, up_bytes, down_bytes, total_bytes FROM phone_totals
