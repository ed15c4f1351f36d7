SELECT inspection_id, camis, inspection_date, grade FROM {{follow_ups}}
