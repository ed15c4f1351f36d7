SELECT src_ord, inspection_program, inspection_type, action, is_closed, score, grade FROM {{cleaned}}
