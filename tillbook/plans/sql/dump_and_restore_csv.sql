SELECT * FROM {control_totals}
