{{payment_versions}}
