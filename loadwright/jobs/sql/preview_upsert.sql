SELECT stage_id, order_no, external_ref,
       if(EXISTS (FROM purchase_orders t
                  WHERE t.order_no = s.order_no AND t.external_ref IS NOT DISTINCT FROM s.external_ref),
          'update', 'create') AS action
FROM staged_orders s
