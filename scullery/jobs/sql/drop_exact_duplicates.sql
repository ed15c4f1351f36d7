FROM {{originals}}
