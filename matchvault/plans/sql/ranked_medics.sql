SELECT * FROM named_medics WHERE drops > 100
