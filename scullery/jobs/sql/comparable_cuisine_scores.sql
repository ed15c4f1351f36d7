FROM {{cuisine_scores}}
