SELECT unnest(['MX', 'CO', 'BR', 'AR', 'CL', 'PE', 'EC', 'VE', 'BO', 'PY', 'UY', 'CR', 'GT', 'PA', 'DO'])
