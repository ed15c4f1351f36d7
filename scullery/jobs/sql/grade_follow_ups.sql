SELECT * EXCLUDE (place) FROM {{follow_ups}}
