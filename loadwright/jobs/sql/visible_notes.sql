SELECT note_id, flow_run_id, message_type, message,
       [role FOR role IN ['AUDITOR', 'AUTHENTICATED', 'BUYER']
           IF contains(',' || visible_for_roles || ',', ',' || role || ',')]
           AS shared_roles
FROM step_notes WHERE len(shared_roles) > 0
