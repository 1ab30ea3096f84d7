SELECT * FROM plan_labels
