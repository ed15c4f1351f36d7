FROM {{loadability}}
