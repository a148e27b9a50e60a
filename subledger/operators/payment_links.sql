-- Payment-app links for every open bill with the default payee.
SELECT id AS bill_id,
       'upi://pay?pa=payee@bank&pn=' || replace(url_encode('Neighbourhood Broadband'), '%2F', '/') || '&am=' || coalesce(regexp_replace(CAST(amount AS VARCHAR), '(\.[0-9])0$', '\1'), 'None') ||
       '&cu=INR&tn=' || replace(url_encode('Internet Bill - ' || coalesce(bill_month, 'None')), '%2F', '/') AS link
FROM bills WHERE status IS NULL OR upper(status) <> 'PAID'
