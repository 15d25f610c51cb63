SELECT number_text AS order_no,
       {{last_reported: Approved}} AS approved, {{last_reported: Confirmed}} AS confirmed,
       {{last_reported: Packed}} AS packed, {{last_reported: Shipped}} AS shipped,
       {{last_reported: Received}} AS received, {{last_reported: Invoiced}} AS invoiced,
       {{last_reported: Paid}} AS paid, {{last_reported: Archived}} AS archived
FROM {{order_records}} WHERE number_text <> '' GROUP BY number_text
