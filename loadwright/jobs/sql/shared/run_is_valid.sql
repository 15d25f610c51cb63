-- Whether the grouped step runs form a valid flow run.
(sum(success_flag) + sum(disabled_flag) + sum(skipped_flag) - sum(invalidated_flag) = count(*))
