-- url and user of every click.
SELECT DISTINCT seq, url, "user" FROM click_events
