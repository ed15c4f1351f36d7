FROM {{violations}}
