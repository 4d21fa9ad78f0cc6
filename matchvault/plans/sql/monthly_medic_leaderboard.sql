SELECT this.*, previous.drops_rank AS previous_rank
FROM medic_months this LEFT JOIN medic_months previous
    ON previous.steam_id = this.steam_id AND previous.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.drops_rank <= 10
