"""Read captures and write results atomically, so interrupted runs never expose partial output."""
