FROM {{critical_shares}}
